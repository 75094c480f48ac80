-- Each store order with the totals of its items, and its number among the customer's orders.
select o.*, b.* exclude (order_id),
    row_number() over (partition by customer order by order_date, id) as order_number
from ${_orders} o
left join (
    select order_id, count(*) as items,
        count(*) filter (type = 'food') as foods,
        count(*) filter (type = 'beverage') as drinks,
        sum(price) as price, sum(cost) as cost
    from ${_items}
    group by order_id
) b on b.order_id = o.id
