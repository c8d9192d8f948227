-- One row per loan and candidate, with the weight of evidence of its bin.
-- uses: loan_bins, woe_table
SELECT row_id, in_sample, feature, coalesce(woe, 0) AS woe FROM loan_bins LEFT JOIN woe_table USING (feature, bin)
