-- The position measures. DuckDB divides decimals as doubles, so each quotient is a fraction of whole numbers:
-- quantities and amounts count ten-thousandths, a unit's worth 10^-14, and values 10^-18.
WITH units AS (
    SELECT *,
           (bought * 10000)::HUGEINT AS b,
           ((bought - sold) * 10000)::HUGEINT AS n,
           (paid * 10000)::HUGEINT AS g,
           100000000000000::HUGEINT AS one,
           (coalesce(adjusted_close_price, 0)::DECIMAL(38, 6) * 1000000)::HUGEINT
               * (coalesce(fx_rate_to_base, 1)::DECIMAL(38, 8) * 100000000)::HUGEINT AS worth
    FROM priced_holdings
), fractions AS (
    SELECT *, [
        [g * 1000000, b],
        [n * g, b],
        [n * worth, one],
        [2 * (n * worth - n * g * one // nullif(b, 0)) - sign(n * g * one % nullif(b, 0)), 2 * one],
        [worth * b - g * one, if(n = 0, 0, g * 100000000)],
        [n * worth * 1000000, sum(n * worth) OVER (PARTITION BY portfolio)]
    ] AS parts
    FROM units
), rounded AS (
    SELECT *, [
        (sign(p[1]) * sign(p[2]) * ((2 * abs(p[1]) + abs(p[2])) // nullif(2 * abs(p[2]), 0)))::DECIMAL(38, 0)
        FOR p IN parts
    ] AS whole
    FROM fractions
)
SELECT * EXCLUDE (portfolio, bought, sold, paid, adjusted_close_price, fx_rate_to_base, price_currency,
                  b, n, g, one, worth, parts, whole),
       TRY_CAST(bought AS DECIMAL(18, 4)) AS total_buy_quantity,
       TRY_CAST(sold AS DECIMAL(18, 4)) AS total_sell_quantity,
       TRY_CAST(bought - sold AS DECIMAL(18, 4)) AS net_quantity,
       TRY_CAST(whole[1] * 0.000001 AS DECIMAL(18, 6)) AS average_buy_price,
       TRY_CAST(whole[2] * 0.0001 AS DECIMAL(18, 4)) AS cost_basis_amount,
       coalesce(adjusted_close_price, 0) AS market_price,
       TRY_CAST(whole[3] * 0.0001 AS DECIMAL(18, 4)) AS market_value,
       TRY_CAST(whole[4] * 0.0001 AS DECIMAL(18, 4)) AS unrealized_gain_loss,
       TRY_CAST(whole[5] * 0.0001 AS DECIMAL(10, 4)) AS unrealized_gain_loss_pct,
       TRY_CAST(whole[6] * 0.0001 AS DECIMAL(10, 4)) AS portfolio_weight_pct,
       price_currency AS base_currency
FROM rounded
