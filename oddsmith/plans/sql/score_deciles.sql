-- uses: band_limits, banded_scores
SELECT
  *,
  (SELECT count(*) FROM banded_scores AS s WHERE s.band = b.band AND sample_role = 'train') AS train_loans,
  (SELECT count(*) FROM banded_scores AS s WHERE s.band = b.band) AS loans
FROM band_limits AS b
