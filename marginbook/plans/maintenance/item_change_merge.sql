SELECT * FROM merged_items
