from shelfrank.cli import main

main()
