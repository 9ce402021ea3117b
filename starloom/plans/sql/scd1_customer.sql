-- uses: ranked_customer_changes
SELECT * EXCLUDE (precedence) FROM ranked_customer_changes WHERE precedence = 1
