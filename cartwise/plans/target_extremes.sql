select max(cast(date as date)) as max_date, max(billing) as max_billing from next_purchases
