-- uses: feature_csi
SELECT row_number() OVER (ORDER BY csi DESC, feature, orig_year) AS shift_rank, *
FROM feature_csi
QUALIFY shift_rank <= 10
