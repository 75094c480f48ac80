select 'month' as series, month::varchar as label, order_count, revenue from ${store_sales_build}
union all
select 'category', category, order_count, revenue from ${sales_by_category}
union all
select 'store', location_name, order_count, revenue from ${sales_by_location}
where revenue_rank <= 10
