SELECT * FROM trend_stats
