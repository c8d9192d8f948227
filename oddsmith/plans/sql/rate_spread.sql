-- uses: priced_loans
SELECT loan_id, orig_year, orig_quarter, term_bucket, orig_interest_rate, rate_spread FROM priced_loans
