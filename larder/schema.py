"""Column names and table schemas shared across the library."""

MACROS = ("protein_g", "carbs_g", "fat_g")
AVG_MACROS = tuple(f"avg_{macro}" for macro in MACROS)
LABEL_COLUMNS = ("diet_type", "cuisine_type")

# The eight columns of a recipe file, mapped to their CSV headers.
COLUMN_HEADERS = {
    "diet_type": "Diet_type",
    "recipe_name": "Recipe_name",
    "cuisine_type": "Cuisine_type",
    "protein_g": "Protein(g)",
    "carbs_g": "Carbs(g)",
    "fat_g": "Fat(g)",
    "extraction_day": "Extraction_day",
    "extraction_time": "Extraction_time",
}
RAW_COLUMNS = tuple(COLUMN_HEADERS)

# The two columns added by the enriched export, mapped to their CSV headers.
RATIO_HEADERS = {
    "protein_to_carbs_ratio": "Protein_to_Carbs_ratio",
    "carbs_to_fat_ratio": "Carbs_to_Fat_ratio",
}

# Accepted headers (stripped, lowercased, spaces removed), mapped to their canonical column names.
HEADER_ALIASES = {
    alias: column
    for column, header in COLUMN_HEADERS.items()
    for alias in (column, header.lower())
}

# Documents can be built without a cuisine; the reports group by it.
DOCUMENT_INPUT_COLUMNS = ("diet_type", *MACROS)
REPORT_INPUT_COLUMNS = (*LABEL_COLUMNS, *MACROS)

# Placeholder for missing labels in aggregations that must include every row.
UNKNOWN_LABEL = "nan"

# Default landing zone location of the current dataset.
DATASET_CONTAINER = "datasets"
DATASET_FILE = "recipes.csv"

DOCUMENT_KEY = ("diet_type", "id")

DIET_DOCUMENT_SCHEMA = (
    "id string, diet_type string, avg_protein_g double, avg_carbs_g double, avg_fat_g double, "
    "recipe_count bigint, is_highest_protein boolean, generated_at string, source string"
)
RECIPE_DOCUMENT_SCHEMA = (
    "id string, diet_type string, recipe_name string, recipe_name_lower string, "
    "cuisine_type string, protein_g double, carbs_g double, fat_g double, "
    "generated_at string, source string, row_position bigint"
)
UPLOAD_EVENT_SCHEMA = (
    "upload_id bigint, container string, blob_name string, landed_at timestamp_ntz"
)


def get_nutrient_name(macro: str) -> str:
    """Return the macro name without its unit suffix, e.g. ``protein`` for ``protein_g``."""
    return macro.removesuffix("_g")
