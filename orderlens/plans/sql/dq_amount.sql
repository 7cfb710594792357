-- uses: orders_obt
SELECT (SELECT sum(gmv) FROM orders_obt)::DECIMAL(28, 2) AS obt_gmv,
    sum(payment_value)::DECIMAL(28, 2) AS raw_gmv
FROM typed_payments SEMI JOIN orders_obt USING (order_id)
