SELECT * FROM claimant_rate
