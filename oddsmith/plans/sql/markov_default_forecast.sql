-- uses: monthly_forecasts, typed_performance
SELECT * EXCLUDE defaults FROM monthly_forecasts WHERE period_month = (SELECT max(period_month) FROM typed_performance)
