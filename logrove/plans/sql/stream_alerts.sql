SELECT * FROM $raise_alerts
