SELECT customer_id, phone_number FROM customer_account WHERE is_non_member
ORDER BY customer_id
