-- Of the model's rules, this states only the one that an export's own schema can't guarantee.
SELECT table_name,
       if(EXISTS (FROM customer_account WHERE is_member AND (member_name IS NULL OR point IS NULL)), NULL, row_count)
           AS row_count
FROM (
${table_row_counts}
)
