select customer, cast(date as date) as date, billing from next_purchases
