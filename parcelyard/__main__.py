from parcelyard.cli import main

main()
