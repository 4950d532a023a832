from lakesift.cli import main

main()
