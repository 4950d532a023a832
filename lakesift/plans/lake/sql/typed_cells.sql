-- Every cell of the lake with its stripped text, its type, and its value as a number or a moment.
WITH cells AS (SELECT * FROM lake_cells)
${cell_typing}
