"""The drink-category label vocabulary.

Position matters: the training flags, the model score columns and the published
prediction columns are all matched to a label by its position in this list.
"""

# The nine drink categories, in vocabulary order, as they appear in the data.
LABELS = [
    "植物饮料",
    "果蔬汁类及其饮料",
    "蛋白饮料",
    "风味饮料",
    "茶（类）饮料",
    "碳酸饮料",
    "咖啡（类）饮料",
    "包装饮用水",
    "特殊用途饮料",
]

# Training-label flag columns, one per label, in vocabulary order.
FLAG_COLUMNS = [
    "plant_clean",
    "fruit_vegetable_clean",
    "protein_clean",
    "flavored_clean",
    "tea_clean",
    "carbonated_clean",
    "coffee_clean",
    "water_clean",
    "special_uses_clean",
]

# Short per-label names used by model score tables, in vocabulary order.
SCORE_COLUMNS = [
    "plant",
    "juice",
    "protein",
    "flavored",
    "tea",
    "carbonated",
    "coffee",
    "water",
    "special",
]

# Published prediction columns.
PRED_COLUMNS = [f"pred_{s}" for s in SCORE_COLUMNS]

N_LABELS = len(LABELS)
