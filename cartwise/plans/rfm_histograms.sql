with d as (
  select customer, cast("timestamp" as date) as day, "transaction", billing
  from basket_lines where customer is not null and "timestamp" is not null),
c as (
  select customer, max(day) as last_day, count(distinct "transaction") as frequency,
         coalesce(sum(billing), 0)::double as billing
  from d group by customer),
m as (select customer, (select max(last_day) from c) - last_day as recency, frequency, billing from c),
long as (
  select 'recency' as metric, recency::double as v, 0.0 as lo, 890.0 as hi, 10.0 as w from m
  union all select 'frequency', frequency::double, 0.0, 180.0, 10.0 from m
  union all select 'billing', billing, 0.0, 21000.0, 1000.0 from m),
spec as (
  select 'recency' as metric, 0.0 as lo, 10.0 as w, 89 as nb
  union all select 'frequency', 0.0, 10.0, 18
  union all select 'billing', 0.0, 1000.0, 21),
bins as (select spec.metric, spec.lo, spec.w, r.range as bin from spec, range(0, 100) r where r.range < spec.nb),
counted as (
  select metric, case when v = hi then cast((hi - lo) / w as bigint) - 1 else cast(floor((v - lo) / w) as bigint) end as bin,
         count(*) as n
  from long where v >= lo and v <= hi group by 1, 2)
select bins.metric, bins.lo + bins.bin * bins.w as bin_start, bins.lo + (bins.bin + 1) * bins.w as bin_end,
       coalesce(counted.n, 0) as n
from bins left join counted on counted.metric = bins.metric and counted.bin = bins.bin
