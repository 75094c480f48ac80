-- Each sold unit once, with its product's price and supply cost in cents.
select i.id, i.order_id, i.sku, p.sku is not null as is_listed, p.name, p.type, p.price, c.cost
from (select distinct * from raw_items) i
left join raw_products p on p.sku = i.sku
left join (
    select sku, sum(s.cost) as cost from raw_products, unnest(supplies) u(s) group by sku
) c on c.sku = i.sku
