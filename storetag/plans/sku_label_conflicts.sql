-- SKUs with two or more distinct non-empty labels.
SELECT sku_code, labels, len(labels)::INT AS n_labels FROM (
  SELECT sku_code, list_sort(list(DISTINCT drink_label) FILTER (WHERE drink_label IS NOT NULL AND drink_label <> '')) AS labels
  FROM sku_labels WHERE sku_name IS NOT NULL GROUP BY sku_code
) WHERE len(labels) >= 2
