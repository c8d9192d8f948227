-- uses: bin_shifts
SELECT * EXCLUDE (level, orig_quarter) FROM bin_shifts WHERE level = 'vintage'
