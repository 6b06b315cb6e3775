"""The jobs themselves, as functions from source DataFrames to result DataFrames."""
