select upload_id,
       count(*) filter (where trim(customer) = '') as missing_customer,
       count(*) filter (where trim(date) = '') as missing_date,
       count(*) filter (where trim(billing) = '' or trim(billing) = 'NaN') as missing_billing,
       count(*) filter (where trim(customer) = '' or trim(date) = '' or trim(billing) = '' or trim(billing) = 'NaN') = 0 as passed
from forecast_uploads group by upload_id
