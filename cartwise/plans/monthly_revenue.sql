select cast(date_trunc('month', cast("timestamp" as date)) as date) as month,
       coalesce(sum(billing), 0)::double as billing
from basket_lines
where "timestamp" is not null
group by 1
