-- uses: shift_tests
SELECT * EXCLUDE level FROM shift_tests WHERE level = 'quarter'
