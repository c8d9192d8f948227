-- uses: dash_vintage
SELECT orig_year, score_psi, score_psi_status AS status, sample_group[3:] AS sample_group FROM dash_vintage
