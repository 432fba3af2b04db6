from feedops.cli import main

main()
