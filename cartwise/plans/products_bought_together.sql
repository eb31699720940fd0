with items as (select distinct "transaction", product from basket_lines where quantity > 0),
total as (select count(distinct "transaction") as n from items),
counts as (select product, count(*) as n from items group by product),
pairs as (
    select a.product as product_a, b.product as product_b, count(*) as n_both
    from items a join items b on a."transaction" = b."transaction" and a.product < b.product
    group by all
)
select product_a, product_b, n_both, a.n as n_a, b.n as n_b, n_both / total.n as support,
    n_both::double * total.n / (a.n::double * b.n) as lift
from pairs join counts a on a.product = product_a join counts b on b.product = product_b cross join total
where 1000 * n_both >= total.n
