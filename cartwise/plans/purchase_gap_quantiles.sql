with days as (
  select distinct customer, cast("timestamp" as date) as d
  from basket_lines
  where customer is not null and "timestamp" is not null),
gaps as (
  select d - lag(d) over (partition by customer order by d) as gap from days)
select cast(count(gap) as bigint) as n_gaps,
       avg(gap)::double as mean_gap,
       quantile_cont(gap, 0.25)::double as p25,
       quantile_cont(gap, 0.5)::double as p50,
       quantile_cont(gap, 0.75)::double as p75,
       quantile_cont(gap, 0.9)::double as p90
from gaps
where gap is not null
