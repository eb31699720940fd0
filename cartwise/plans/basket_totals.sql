select customer, "transaction", "timestamp", cast("timestamp" as date) as date,
       coalesce(sum(billing), 0)::double as billing, count(*) as n_lines
from basket_lines
where customer is not null
group by customer, "transaction", "timestamp"
