with attributes as (
    select sku,
        max(a.attribute_value) filter (a.attribute_name = 'spice_level') as spice_level,
        max(a.attribute_value) filter (a.attribute_name = 'allergens') as allergens,
        max(a.attribute_value) filter (a.attribute_name = 'is_vegetarian') as vegetarian,
        max(a.attribute_value) filter (a.attribute_name = 'calories') as energy
    from raw_products p, unnest(p.attributes) u(a)
    group by sku
)
select product_id, product_name, product_price,
    product_type is not distinct from 'food' as is_food_item,
    product_type is not distinct from 'beverage' as is_drink_item,
    nullif(p.brand_id, '') as brand_id, spice_level, allergens,
    vegetarian = 'true' as is_vegetarian,
    if(regexp_full_match(energy, '[0-9]{1,18}'), try_cast(energy as bigint), null) as calories,
    valid_from, valid_to, valid_to is null as is_current
from ${products_snapshot}
left join raw_products p on p.sku = product_id
left join attributes a on a.sku = product_id
