select line_id, batch_id, target,
    case
        when not is_valid then 'rejected'
        when target = 'orders'
            and bool_or(target = 'items' and not is_valid) over (partition by batch_id) then 'held'
        else 'appended'
    end as outcome,
    if(is_valid, id, null) as record_id
from ${_feed_lines}
