-- uses: session_requests
WITH stage_times AS (
    SELECT
        session_start::DATE AS day,
        min(timestamp) FILTER (status < 400 AND starts_with(page, '/listing/')) AS listed,
        list(timestamp) FILTER (status < 400 AND page = '/cart') AS carts,
        list(timestamp) FILTER (status < 400 AND page = '/checkout') AS checkouts,
        list(timestamp) FILTER (status < 400 AND page = '/checkout/confirm') AS confirmations
    FROM session_requests
    GROUP BY ip, session_start
), earliest AS (
    SELECT
        day, listed,
        list_min([moment FOR moment IN carts IF moment >= listed]) AS in_cart,
        list_min([moment FOR moment IN checkouts IF moment >= in_cart]) AS at_checkout,
        list_min([moment FOR moment IN confirmations IF moment >= at_checkout]) AS ordered
    FROM stage_times
)
SELECT
    day,
    count(*) AS sessions,
    count(listed) AS listing,
    count(in_cart) AS cart,
    count(at_checkout) AS checkout,
    count(ordered) AS confirmed
FROM earliest
GROUP BY day
