"""Reading raw files and storing the Bronze, Silver and Gold layers; warehouse delivery."""
