-- One row per stored card and feature.
SELECT * EXCLUDE coefficients, len(coefficients) AS k, unnest(coefficients, recursive := true) FROM card_specs
