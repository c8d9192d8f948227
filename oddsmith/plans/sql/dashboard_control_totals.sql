-- uses: dash_vintage, dash_score_bands, dash_score_distribution, dash_csi, dash_scorecard, dash_state
SELECT
  dataset,
  column_name,
  len(cells.texts) AS row_count,
  len(cells.texts) - list_count(cells.texts) AS null_count,
  coalesce(list_sum([if(cells.is_text, length(t), abs(TRY_CAST(t AS DOUBLE))) FOR t IN cells.texts]), 0) AS total
FROM (
  SELECT 'vintage' AS dataset, * FROM (UNPIVOT (
    SELECT {texts: coalesce(list(COLUMNS(*)::VARCHAR), []), is_text: typeof(min(COLUMNS(*))) = 'VARCHAR'}
    FROM dash_vintage
  ) ON COLUMNS(*) INTO NAME column_name VALUE cells)
  UNION ALL
  SELECT 'score_bands' AS dataset, * FROM (UNPIVOT (
    SELECT {texts: coalesce(list(COLUMNS(*)::VARCHAR), []), is_text: typeof(min(COLUMNS(*))) = 'VARCHAR'}
    FROM dash_score_bands
  ) ON COLUMNS(*) INTO NAME column_name VALUE cells)
  UNION ALL
  SELECT 'score_distribution' AS dataset, * FROM (UNPIVOT (
    SELECT {texts: coalesce(list(COLUMNS(*)::VARCHAR), []), is_text: typeof(min(COLUMNS(*))) = 'VARCHAR'}
    FROM dash_score_distribution
  ) ON COLUMNS(*) INTO NAME column_name VALUE cells)
  UNION ALL
  SELECT 'csi' AS dataset, * FROM (UNPIVOT (
    SELECT {texts: coalesce(list(COLUMNS(*)::VARCHAR), []), is_text: typeof(min(COLUMNS(*))) = 'VARCHAR'}
    FROM dash_csi
  ) ON COLUMNS(*) INTO NAME column_name VALUE cells)
  UNION ALL
  SELECT 'scorecard' AS dataset, * FROM (UNPIVOT (
    SELECT {texts: coalesce(list(COLUMNS(*)::VARCHAR), []), is_text: typeof(min(COLUMNS(*))) = 'VARCHAR'}
    FROM dash_scorecard
  ) ON COLUMNS(*) INTO NAME column_name VALUE cells)
  UNION ALL
  SELECT 'state' AS dataset, * FROM (UNPIVOT (
    SELECT {texts: coalesce(list(COLUMNS(*)::VARCHAR), []), is_text: typeof(min(COLUMNS(*))) = 'VARCHAR'}
    FROM dash_state
  ) ON COLUMNS(*) INTO NAME column_name VALUE cells)
)
