WITH RECURSIVE contacts AS (
    SELECT customer_id, email AS contact FROM silver_customers
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM silver_customers
    WHERE length(digits) >= 7
), personal AS (
    FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM personal AS a JOIN personal AS b USING (contact)
), reach(customer_id, member) AS (
    SELECT customer_id, customer_id FROM silver_customers
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = member
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id
