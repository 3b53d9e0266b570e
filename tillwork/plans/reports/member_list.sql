SELECT customer_id, phone_number, member_name, point FROM customer_account WHERE is_member
ORDER BY customer_id
