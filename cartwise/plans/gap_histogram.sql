with b as (select customer, "transaction", "timestamp", cast("timestamp" as date) as date, coalesce(sum(billing), 0)::double as billing, count(*) as n_lines from basket_lines where customer is not null and "timestamp" is not null group by customer, "transaction", "timestamp"),
g as (select date - lag(date) over (partition by customer order by "timestamp", "transaction") as gap from b),
c as (
  select case when gap = 890 then 88 else cast(floor(gap / 10) as bigint) end as bin, count(*) as n
  from g where gap is not null and gap >= 0 and gap <= 890 group by 1),
bins as (select range as bin from range(0, 89))
select cast(bins.bin * 10 as integer) as bin_start, cast(bins.bin * 10 + 10 as integer) as bin_end,
       coalesce(c.n, 0) as n
from bins left join c on c.bin = bins.bin
