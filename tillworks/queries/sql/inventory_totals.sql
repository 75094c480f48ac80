select count(*) as positions, coalesce(sum(quantity_on_hand), 0)::bigint as on_hand,
    coalesce(sum(held_quantity), 0)::bigint as held,
    coalesce(sum(available_quantity), 0)::bigint as available,
    count(*) filter (is_below_reorder_point) as below_reorder
from ${inventory_position}
