-- uses: loan_features
SELECT loan_id, term_bucket, relief_refi_flag, has_secondary_financing, num_units FROM loan_features
