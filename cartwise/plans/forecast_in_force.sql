with purchases as (
  select customer, min(date) as purchased_at from next_purchases group by customer
), forecasts as (
  select trim(customer) as customer, uploaded_at, upload_id, line_no, model, try_cast(split_part(trim(date), 'T', 1) as date) as date,
    case when lower(trim(billing)) = 'nan' then null else try_cast(trim(billing) as double) end as billing
  from forecast_uploads
), ranked as (
  select f.*, row_number() over (partition by f.customer order by uploaded_at desc, upload_id desc, line_no desc) as place
  from forecasts f join purchases p on f.customer = p.customer and f.uploaded_at < p.purchased_at where f.date is not null
)
select p.customer, purchased_at, upload_id, model, date as forecast_date, billing as forecast_billing,
  cast(cast(purchased_at as date) - date as int) as delta_days
from purchases p left join (from ranked where place = 1) f on p.customer = f.customer
