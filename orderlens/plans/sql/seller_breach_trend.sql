-- uses: seller_sla_audit
WITH months AS (
    SELECT seller_id, date_trunc('month', purchase_ts) AS first_day, count(*) AS line_count,
        sum(is_sla_breach)::BIGINT AS breaches
    FROM seller_sla_audit JOIN delivered_orders USING (order_id)
    WHERE seller_id IS NOT NULL AND purchase_ts IS NOT NULL
    GROUP BY ALL
)
SELECT this.seller_id, strftime(this.first_day, '%Y-%m') AS purchase_month, this.line_count,
    this.breaches, this.breaches / this.line_count AS breach_rate,
    sum(recent.line_count)::BIGINT AS rolling_lines,
    sum(recent.breaches) / sum(recent.line_count) AS rolling_breach_rate
FROM months AS this
JOIN months AS recent ON recent.seller_id = this.seller_id
    AND date_diff('month', recent.first_day, this.first_day) BETWEEN 0 AND 2
GROUP BY ALL
