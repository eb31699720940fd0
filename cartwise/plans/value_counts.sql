select 'customer' as dimension, customer as value, count(*) as n from basket_lines where customer is not null group by 2
union all select 'chain', chain, count(*) from basket_lines where chain is not null group by 2
union all select 'shop', shop, count(*) from basket_lines where shop is not null group by 2
union all select 'seller', seller, count(*) from basket_lines where seller is not null group by 2
union all select 'product', product, count(*) from basket_lines where product is not null group by 2
