select d as date_day, md5(strftime(d, '%Y-%m-%d')) as date_id, year(d)::int as year_number,
    quarter(d)::int as quarter_number, month(d)::int as month_number, monthname(d) as month_name,
    strftime(d, '%U')::int as week_number, (dayofweek(d) + 1)::int as day_of_week_number,
    dayname(d) as day_name, isodow(d) >= 6 as is_weekend, count(distinct o.id) as order_count
from (select date '2000-01-01' + n::int as d from range(10958) days(n))
left join raw_orders o on o.ordered_at::date = d
group by d
