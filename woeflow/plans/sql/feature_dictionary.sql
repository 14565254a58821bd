SELECT DISTINCT feature, type FROM factor_values
