WITH prepared AS {parts/filled_values}
SELECT * FROM {parts/feature_rows}
