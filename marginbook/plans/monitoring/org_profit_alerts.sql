SELECT * FROM org_alerts
