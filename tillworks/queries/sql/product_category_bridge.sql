select distinct sku as product_id, category_id
from raw_products, unnest(category_ids) u(category_id)
where category_id is not null
