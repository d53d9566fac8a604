SELECT * FROM $minute_features
