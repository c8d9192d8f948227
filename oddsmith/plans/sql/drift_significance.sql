-- uses: shift_tests
SELECT * EXCLUDE (level, orig_quarter) FROM shift_tests WHERE level = 'vintage'
