select md5(s.id || '-' || sku) as supply_uuid, s.id as supply_id, sku as product_id,
    s.name as supply_name, (s.cost * 0.01)::decimal(16, 2) as supply_cost,
    s.perishable as is_perishable_supply
from raw_products, unnest(supplies) u(s)
