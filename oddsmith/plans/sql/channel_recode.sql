-- uses: book
SELECT loan_id, orig_year, channel FROM book
