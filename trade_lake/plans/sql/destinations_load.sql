-- The dictionary under the model's column names.
SELECT
    cd AS cod_destinacion,
    descripcin AS descripcion_dest,
    suspensivo__definitivo__temporal AS tipo_regimen_base,
    import__export AS tipo_operacion_base,
    observacion
FROM destinations
