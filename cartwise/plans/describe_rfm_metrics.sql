with d as (
  select customer, cast("timestamp" as date) as day, "transaction", billing
  from basket_lines where customer is not null and "timestamp" is not null),
c as (
  select customer, max(day) as last_day, count(distinct "transaction") as frequency,
         coalesce(sum(billing), 0)::double as billing
  from d group by customer),
m as (select customer, (select max(last_day) from c) - last_day as recency, frequency, billing from c),
long as (
  select 'recency' as metric, recency::double as v from m
  union all select 'frequency', frequency::double from m
  union all select 'billing', billing from m)
select metric, count(*) as count, avg(v) as mean, case when count(*) >= 2 then stddev_samp(v) end as std,
       min(v) as min, quantile_cont(v, 0.25) as p25, quantile_cont(v, 0.5) as p50, quantile_cont(v, 0.75) as p75,
       max(v) as max
from long group by metric
