"""Where data enters and leaves the library: landed responses, provider lists and the lake."""
