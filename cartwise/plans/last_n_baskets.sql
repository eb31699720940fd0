with b as (select customer, "transaction", "timestamp", cast("timestamp" as date) as date, coalesce(sum(billing), 0)::double as billing, count(*) as n_lines from basket_lines where customer is not null and "timestamp" is not null group by customer, "transaction", "timestamp"),
g as (
  select *,
         cast(date - lag(date) over (partition by customer order by "timestamp", "transaction") as integer) as date_diff,
         row_number() over (partition by customer order by "timestamp" desc, "transaction" desc) as recent_rank
  from b)
select customer, "transaction", "timestamp", date, billing, date_diff, cast(recent_rank as integer) as recent_rank
from g where recent_rank <= 5
