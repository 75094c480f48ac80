select i.id as order_item_id, order_id, sku as product_id, order_date as ordered_at,
    name as product_name, (price * 0.01)::decimal(16, 2) as product_price,
    if(is_listed, type is not distinct from 'food', null) as is_food_item,
    if(is_listed, type is not distinct from 'beverage', null) as is_drink_item,
    (cost * 0.01)::decimal(16, 2) as supply_cost
from ${_items} i
left join ${_orders} o on o.id = i.order_id
