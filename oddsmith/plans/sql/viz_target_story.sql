-- uses: dash_vintage
SELECT
  orig_year,
  unnest(['Adjusted (forbearance excluded)', 'Unadjusted (raw 90+ days past due)']) AS series,
  unnest([v.bad_rate, bad_rate_unadjusted]) AS bad_rate
FROM dash_vintage AS v
WHERE v.bad_rate IS NOT NULL
