with ids as (select distinct regexp_replace(customer, '^\s+|\s+$', '', 'g') as customer from roster),
truth as (
    select customer, "date"::date as day, billing
    from next_purchases
    where customer in (select customer from ids where customer <> '')
    qualify row_number() over (partition by customer order by "date", billing nulls last) = 1
),
total as (select count(*) as n from truth),
forecasts as (
    select upload_id, model, t.customer, t.day, t.billing,
        try_cast(split_part(trim(u."date"), 'T', 1) as date) as forecast_day,
        nullif(try_cast(trim(u.billing) as double), 'nan'::double) as forecast_billing
    from forecast_uploads u left join truth t on trim(u.customer) = t.customer
),
files as (
    select upload_id, min(model) as model, count(customer) as n_forecast,
        count(*) filter (day = forecast_day and abs(billing - forecast_billing) <= 10) as hits
    from forecasts group by upload_id
)
select upload_id, model, total.n as n_truth, n_forecast, n_forecast = total.n as accepted,
    case when n_forecast = total.n then hits end as hits,
    case when n_forecast = total.n and total.n > 0 then hits / total.n end as score
from files cross join total
