{{price_history}}
SELECT * FROM history
