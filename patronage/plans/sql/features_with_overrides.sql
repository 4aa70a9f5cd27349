-- substitute: feature_settings = quarter_end_settings
SELECT * FROM customer_features
