SELECT * FROM imbalance_mart
