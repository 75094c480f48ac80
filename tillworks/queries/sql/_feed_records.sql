-- The first valid line of each record of the order feed.
select * from ${_feed_lines}
where is_valid
qualify row_number() over (partition by target, id order by line_id) = 1
